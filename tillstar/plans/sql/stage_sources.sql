-- needs: table_row_counts
SELECT table_name, row_count AS rows_read, row_count AS rows_staged FROM table_row_counts
