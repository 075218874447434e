-- uses: compress_players
SELECT player_id, born AS date_of_birth, contract_end AS contract_expiration_date,
       round_even((epoch_us(DATE '2025-04-01') - epoch_us(born)) / 31557600e6, 0)::BIGINT AS age,
       CASE WHEN list_count(fees) = len(fees) THEN list_max(fees) END AS max_transfer_fee
FROM (SELECT player_id, instant(date_of_birth) AS born,
             instant(contract_expiration_date) AS contract_end,
             [TRY_CAST(fee AS DOUBLE) FOR fee IN string_split(transfer_fee_history, ', ')] AS fees
      FROM compress_players)
