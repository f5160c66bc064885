SELECT ticker, date, close, volume FROM ${exchange_rows}
WHERE has_close
  AND payload_id IN (SELECT payload_id FROM ${exchange_payload_audit} WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY payload_id DESC, position DESC) = 1
