SELECT * FROM (VALUES ('all', 'All channels', 1), ('ONLINE', 'Online shop', 2), ('OFFLINE', 'Physical stores', 3)) AS v(channel, channel_label, sort_order)
