-- Traffic-adjusted event spikes and drops on the day before the latest day.
with bounds as (
  select max(d) as as_of from (
    select max(strptime(event_date, '%Y%m%d')::date) as d from event_log
    union all select max(strptime(event_date, '%Y%m%d')::date) from intraday_log)
), log as (
  select e.* replace (strptime(e.event_date, '%Y%m%d')::date as event_date) from event_log e, bounds b
  where strptime(e.event_date, '%Y%m%d')::date between b.as_of - 28 and b.as_of - 1
  union all
  select i.* replace (strptime(i.event_date, '%Y%m%d')::date as event_date) from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of
  union all
  select i.* replace (strptime(i.event_date, '%Y%m%d')::date as event_date) from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of - 1
    and i.property_id not in (select e.property_id from event_log e, bounds b2
                              where strptime(e.event_date, '%Y%m%d')::date = b2.as_of - 1)
), excluded as (
  select property_id, regexp_replace(n, '^\s+|\s+$', '', 'g') as event_name
  from audit_settings, unnest(string_split(coalesce(events_exclusion, ''), ',')) as t(n)
), kept as (
  select * from log l
  where event_name is not null
    and not exists (select 1 from excluded x where x.property_id = l.property_id and x.event_name = l.event_name)
), events as (
  select property_id, event_date, event_name, platform from kept where platform in ('WEB', 'ANDROID', 'IOS')
), plan as (
  select row_id, property_id,
         nullif(regexp_replace(event_group, '^\s+|\s+$', '', 'g'), '') as grp,
         nullif(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '') as name,
         nullif(regexp_replace(event_description, '^\s+|\s+$', '', 'g'), '') as descr,
         case upper(regexp_replace(platform_web, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as pw,
         case upper(regexp_replace(platform_android, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as pa,
         case upper(regexp_replace(platform_ios, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as pi
  from plan_events
), published as (
  select * from (
    select *, row_number() over (partition by property_id, name order by row_id) as rn from plan
    where grp is not null and name is not null and descr is not null
      and (coalesce(pw, false) or coalesce(pa, false) or coalesce(pi, false)))
  where rn = 1 and name <> 'ga4_config'
), keys as (
  select distinct property_id, event_name from events
  union select property_id, name from published
), days as (
  select unnest(generate_series(b.as_of - 28, b.as_of, interval 1 day))::date as event_date from bounds b
), counts as (
  select property_id, event_date, event_name,
         count(*) filter (where platform = 'WEB') as w,
         count(*) filter (where platform = 'ANDROID') as a,
         count(*) filter (where platform = 'IOS') as i
  from events group by all
), daily as (
  select k.property_id, d.event_date, k.event_name,
         coalesce(c.w, 0) + coalesce(c.a, 0) + coalesce(c.i, 0) as count_total,
         coalesce(c.w, 0) as count_web, coalesce(c.a, 0) as count_android, coalesce(c.i, 0) as count_ios
  from keys k cross join days d left join counts c using (property_id, event_date, event_name)
), sess as (
  select property_id, event_date, platform, count(distinct (user_pseudo_id, sid)) as session_count
  from (select property_id, event_date, platform, user_pseudo_id,
               (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value as sid from log)
  where user_pseudo_id is not null and sid is not null and platform is not null and platform <> ''
  group by all
), traffic as (
  select property_id, platform, event_date, session_count,
         avg(session_count) over w as session_mean,
         case when avg(session_count) over w <> 0
              then abs(session_count - avg(session_count) over w) / avg(session_count) over w end as session_delta,
         least(greatest(coalesce(session_count / nullif(avg(session_count) over w, 0), 1.0), 0.5), 3.0) as traffic_factor
  from sess
  where platform in ('WEB', 'ANDROID', 'IOS') and event_date < (select as_of from bounds)
  window w as (partition by property_id, platform order by event_date rows between 90 preceding and 1 preceding)
), anomaly_excluded as (
  select property_id, regexp_replace(n, '^\s+|\s+$', '', 'g') as event_name
  from audit_settings, unnest(string_split(coalesce(events_exclusion, '') || ',' || coalesce(events_anomaly_exclusion, ''), ',')) as t(n)
), series as (
  select d.property_id, d.event_name, p.platform, d.event_date,
         case p.platform when 'WEB' then d.count_web when 'ANDROID' then d.count_android else d.count_ios end as actual_count
  from daily d cross join (select unnest(['WEB', 'ANDROID', 'IOS']) as platform) p
  where not exists (select 1 from anomaly_excluded x where x.property_id = d.property_id and x.event_name = d.event_name)
    and exists (select 1 from sess s where s.property_id = d.property_id and s.platform = p.platform
                and s.event_date = d.event_date)
), eligible as (
  select * from series
  qualify count(*) over (partition by property_id, event_name, platform) >= 28
), base as (
  select property_id, event_name, platform, event_date, actual_count,
         count(actual_count) over w as prior_rows, avg(actual_count) over w as baseline_mean,
         stddev_samp(actual_count) over w as baseline_sd
  from eligible
  where event_date < (select as_of from bounds)
  window w as (partition by property_id, event_name, platform order by event_date
               rows between 90 preceding and 1 preceding)
), scored as (
  select b.*, coalesce(t.traffic_factor, 1.0) as m,
         b.baseline_mean * coalesce(t.traffic_factor, 1.0) as expected,
         3 * b.baseline_sd * sqrt(coalesce(t.traffic_factor, 1.0)) as band
  from base b left join traffic t using (property_id, platform, event_date)
  where b.event_date = (select as_of from bounds) - 1
)
select property_id, event_date, platform, event_name as name, 'event' as type, actual_count,
       expected as expected_count,
       round((actual_count - expected) / expected, 2) as net_change_percentage,
       null::varchar as parameter_scope, event_name,
       round(expected + band, 2) as upper_bound, greatest(round(expected - band, 2), 0) as lower_bound
from scored
where baseline_mean >= 10 and (actual_count > expected + band or actual_count < expected - band)
  and abs(actual_count - expected) > 0.1 * expected
