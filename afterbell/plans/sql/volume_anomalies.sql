SELECT (row_number() OVER (ORDER BY volume_z DESC, ticker))::INT AS place,
       ticker, close, ret_1, volume_z
FROM ${universe_snapshot} WHERE volume_z > 2
