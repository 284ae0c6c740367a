SELECT * FROM (VALUES (1, 1, 'ONLINE', 'Online shop'), (2, 2, 'OFFLINE', 'Physical stores')) AS v(channel_key, channel_id, code, name)
