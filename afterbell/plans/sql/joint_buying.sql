SELECT (row_number() OVER (ORDER BY foreign_net DESC, ticker))::INT AS place,
       ticker, foreign_net, trust_net
FROM ${universe_snapshot} WHERE foreign_net > 0 AND trust_net > 0 QUALIFY place <= 8
