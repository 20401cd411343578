SELECT * FROM {{registry_data_lines}}
