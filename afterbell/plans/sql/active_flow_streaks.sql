SELECT (row_number() OVER (ORDER BY foreign_streak DESC, ticker))::INT AS place,
       ticker, foreign_streak, trust_streak
FROM ${universe_snapshot} WHERE abs(foreign_streak) >= 3 OR abs(trust_streak) >= 3
