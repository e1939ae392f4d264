SELECT table_name, column_names, row_count FROM {{replicate_tables}}
UNION ALL
SELECT 'etl_log', 'log_id,execution_date,num_records_processed,status,executed_by', 0
