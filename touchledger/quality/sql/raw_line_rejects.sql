select
    line_id, delivery, file_path, line_no, field_count,
    if(field_count = 22, 'bad_value', 'field_count') as reason,
    bad_field, line_text
from (${checked_log_lines})
where field_count <> 22 or bad_field is not null
