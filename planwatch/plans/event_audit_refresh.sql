-- Event status of a first run: plan reconciled with observed events of the look-back.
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
), agg as (
  select property_id, event_name,
         sum(count_total)::bigint as ct, sum(count_web)::bigint as cw, sum(count_android)::bigint as ca, sum(count_ios)::bigint as ci,
         min(event_date) filter (where count_total > 0) as f_t, min(event_date) filter (where count_web > 0) as f_w,
         min(event_date) filter (where count_android > 0) as f_a, min(event_date) filter (where count_ios > 0) as f_i,
         max(event_date) filter (where count_total > 0) as l_t, max(event_date) filter (where count_web > 0) as l_w,
         max(event_date) filter (where count_android > 0) as l_a, max(event_date) filter (where count_ios > 0) as l_i
  from daily group by all
)
select a.property_id, a.event_name,
       case when p.name is not null then replace(replace(p.grp, '\r\n', chr(10)), '\n', chr(10)) end as event_group,
       case when p.name is not null then replace(replace(p.descr, '\r\n', chr(10)), '\n', chr(10))
            else 'Not Documented' end as event_description,
       case when p.name is null then 'Not Documented' when a.ct > 0 then 'Documented and Data'
            else 'Documented no Data' end as status,
       case when p.name is not null and p.pw is not null then p.pw when a.ct > 0 then a.cw > 0 end as platform_web,
       case when p.name is not null and p.pa is not null then p.pa when a.ct > 0 then a.ca > 0 end as platform_android,
       case when p.name is not null and p.pi is not null then p.pi when a.ct > 0 then a.ci > 0 end as platform_ios,
       a.ct as count_total, a.cw as count_web, a.ca as count_android, a.ci as count_ios,
       f_t as first_seen_total, f_w as first_seen_web, f_a as first_seen_android, f_i as first_seen_ios,
       l_t as last_seen_total, l_w as last_seen_web, l_a as last_seen_android, l_i as last_seen_ios
from agg a left join published p on p.property_id = a.property_id and p.name = a.event_name
