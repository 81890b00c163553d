with audiences as (
    select
        uid,
        campaign,
        count(*) over (partition by campaign) as size,
        max(max(conversion)) over (partition by uid) = 1 as converted
    from impressions
    where cost > 0 and uid is not null and campaign is not null
    group by uid, campaign
)
select
    a.campaign as campaign_a,
    b.campaign as campaign_b,
    a.size as users_a,
    b.size as users_b,
    count(*) as shared_users,
    shared_users / (users_a + users_b - shared_users) as jaccard,
    count(*) filter (a.converted) as shared_converters
from audiences as a join audiences as b on a.uid = b.uid and a.campaign < b.campaign
group by campaign_a, campaign_b, users_a, users_b
