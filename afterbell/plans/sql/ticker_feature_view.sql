SELECT * FROM (
    SELECT ticker, date AS as_of, COLUMNS(* EXCLUDE (ticker, date))::DOUBLE FROM ${feature_snapshot}
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, as_of))))
