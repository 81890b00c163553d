select * from impressions order by impression_id limit 5
