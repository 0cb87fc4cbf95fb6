SELECT file_name, line_no, field_name, item_no, answer FROM record_answers
