select min(impression_id) as impression_id, * exclude (impression_id), count(*) as copies
from impressions
group by all
