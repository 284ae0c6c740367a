SELECT * FROM (VALUES (1, 'desktop', 'Desktop'), (2, 'mobile', 'Mobile'), (3, 'tablet', 'Tablet'), (-1, 'unknown', 'Unknown')) AS v(device_key, device_code, description)
