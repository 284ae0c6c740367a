SELECT * FROM (VALUES (1, 'ads', 'Paid ads', TRUE), (2, 'direct', 'Direct', FALSE), (3, 'referral', 'Referral', FALSE),
                      (4, 'organic', 'Organic search', FALSE), (-1, 'unknown', 'Unknown', FALSE)) AS v(traffic_source_key, source_code, description, is_paid)
