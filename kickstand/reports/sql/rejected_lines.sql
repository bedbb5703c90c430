SELECT source, line_id, file_id, reason, column_name FROM $checked_lines WHERE reason IS NOT NULL
