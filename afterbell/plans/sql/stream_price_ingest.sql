SELECT * EXCLUDE (outcome) FROM ${upsert_prices}
