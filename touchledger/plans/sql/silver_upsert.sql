with impressions as (${current_impressions})
select silver.*, update_id
from (${silver_clean_impressions}) as silver join impressions using (impression_id)
