-- uses: history_inputs
SELECT * FROM history_inputs WHERE t2m_future_1h IS NOT NULL
