-- The newest version of every impression. `main.` names the table where a CTE hides it.
select * exclude (batch_no)
from (from main.impressions union all by name from impression_updates)
qualify row_number() over (partition by impression_id order by update_id desc nulls last) = 1
