-- Every line of a log file but its headers, split into fields and checked against the schema.
with split as (
    select
        *,
        row_number() over (partition by delivery, file_path order by line_id) as line_no,
        string_split(regexp_replace(line_text, '\r\z', ''), chr(9)) as fields,
        [regexp_full_match(f, '-?[0-9]+') and try_cast(f as bigint) is not null for f in fields]
            as whole,
        [
            regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                and coalesce(isfinite(try_cast(f as double)), false)
            for f in fields
        ] as finite
    from raw_lines
    where file_path like '%.tsv' or file_path like '%.csv'
)
select
    * exclude (whole, finite),
    len(fields)::int as field_count,
    case
        when field_count <> 22 then null
        when not whole[1] or try_cast(fields[1] as bigint) < 0 then 'timestamp'
        when fields[4] not in ('0', '1') then 'conversion'
        when not whole[5] then 'conversion_timestamp'
        when fields[7] not in ('0', '1') then 'attribution'
        when fields[8] not in ('0', '1') then 'click'
        when not whole[9] then 'click_pos'
        when not whole[10] then 'click_nb'
        when not finite[11] and fields[11] <> '' then 'cost'
        when not finite[12] then 'cpo'
        when not whole[13] then 'time_since_last_click'
    end as bad_field
from split
where fields[1] <> 'timestamp'
