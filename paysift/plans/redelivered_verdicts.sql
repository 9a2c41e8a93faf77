SELECT msg_id, count(*) AS copies FROM server_messages GROUP BY msg_id HAVING count(*) >= 2
