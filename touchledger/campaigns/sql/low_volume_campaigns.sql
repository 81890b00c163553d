select campaign, impressions, count(*) over () as campaigns_with_under_100_impressions
from (${campaign_totals})
where impressions < 100
