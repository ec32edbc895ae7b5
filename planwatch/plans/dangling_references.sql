-- Listed parameters that the property's dictionary does not define in that scope.
with pe as (
  select row_id, property_id, selected,
         nullif(regexp_replace(event_group, '^\s+|\s+$', '', 'g'), '') as event_group, nullif(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '') as event_name,
         nullif(regexp_replace(event_description, '^\s+|\s+$', '', 'g'), '') as event_description,
         case upper(regexp_replace(platform_web, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_web, case upper(regexp_replace(platform_android, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_android,
         case upper(regexp_replace(platform_ios, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_ios,
         list_filter(list_transform(regexp_split_to_array(coalesce(event_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as ep, list_filter(list_transform(regexp_split_to_array(coalesce(item_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as ip, list_filter(list_transform(regexp_split_to_array(coalesce(user_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as up
  from plan_events
), pp as (
  select row_id, property_id, selected,
         nullif(regexp_replace(parameter_group, '^\s+|\s+$', '', 'g'), '') as parameter_group, nullif(regexp_replace(parameter_display_name, '^\s+|\s+$', '', 'g'), '') as parameter_display_name,
         nullif(regexp_replace(parameter_name, '^\s+|\s+$', '', 'g'), '') as parameter_name,
         case upper(nullif(regexp_replace(parameter_scope, '^\s+|\s+$', '', 'g'), '')) when 'ITEMS' then 'ITEM' else upper(nullif(regexp_replace(parameter_scope, '^\s+|\s+$', '', 'g'), '')) end as parameter_scope,
         nullif(regexp_replace(parameter_type, '^\s+|\s+$', '', 'g'), '') as parameter_type, nullif(regexp_replace(parameter_description, '^\s+|\s+$', '', 'g'), '') as parameter_description,
         case upper(regexp_replace(platform_web, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_web, case upper(regexp_replace(platform_android, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_android,
         case upper(regexp_replace(platform_ios, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_ios
  from plan_parameters
), entries as (
  select row_id, property_id, event_name, 'EVENT' as scope, unnest(ep) as name from pe
  union all select row_id, property_id, event_name, 'ITEM', unnest(ip) from pe
  union all select row_id, property_id, event_name, 'USER', unnest(up) from pe
), dict_keys as (
  select distinct property_id, parameter_name, parameter_scope from pp
), firsts as (
  select * from pe
  where event_group is not null and event_name is not null and event_description is not null
    and (coalesce(platform_web, false) or coalesce(platform_android, false) or coalesce(platform_ios, false))
  qualify row_number() over (partition by property_id, event_name order by row_id) = 1
), plan_edge as (
  select distinct e.property_id, e.event_name, e.name as parameter_name, e.scope as parameter_scope
  from entries e join firsts f on f.row_id = e.row_id
  where exists (select 1 from dict_keys d where d.property_id = e.property_id and d.parameter_name = e.name
                and d.parameter_scope = e.scope)
), listed as (
  select distinct property_id, name as parameter_name, scope as parameter_scope from entries
), dict as (
  select * from (
    select p.* from pp p
    where exists (select 1 from listed l where l.property_id = p.property_id
                  and l.parameter_name = p.parameter_name and l.parameter_scope = p.parameter_scope)
    qualify row_number() over (partition by property_id, parameter_name, parameter_scope order by row_id) = 1)
  where parameter_group is not null and parameter_display_name is not null and parameter_description is not null
    and (coalesce(platform_web, false) or coalesce(platform_android, false) or coalesce(platform_ios, false))
)
select distinct e.property_id, e.event_name, e.name as parameter_name, e.scope as parameter_scope
from entries e
where not exists (select 1 from dict_keys d where d.property_id = e.property_id and d.parameter_name = e.name
                  and d.parameter_scope = e.scope)
