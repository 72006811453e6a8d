SELECT
    seq,
    if(u.user_id IS NULL, e.user_id, u.account_name) AS user_id,
    if(a.user_id IS NULL, e.user_a, a.account_name) AS user_a,
    if(b.user_id IS NULL, e.user_b, b.account_name) AS user_b,
    if(w.user_id IS NULL, e.winner, w.account_name) AS winner,
    list_count([u.user_id, a.user_id, b.user_id, w.user_id])::INTEGER AS hits
FROM raw_events e
LEFT JOIN account_names u ON u.user_id = e.user_id
LEFT JOIN account_names a ON a.user_id = e.user_a
LEFT JOIN account_names b ON b.user_id = e.user_b
LEFT JOIN account_names w ON w.user_id = e.winner
WHERE readable
