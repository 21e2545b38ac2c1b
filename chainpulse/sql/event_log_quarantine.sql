SELECT tx_hash, event_index, contract_address, _inserted_timestamp,
  CASE WHEN decoded_log IS NULL THEN 'null_payload' ELSE 'invalid_json' END AS reason
FROM pl WHERE obj IS NULL
