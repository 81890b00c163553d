with impressions as (${current_impressions})
select * from (${gold_campaign_touchpoints})
