-- Parameter names and scopes excluded from the parameter audit.
with entries as (
  select property_id, regexp_replace(e, '^\s+|\s+$', '', 'g') as entry
  from audit_settings, unnest(string_split(coalesce(parameters_exclusion, ''), ',')) as t(e)
), parts as (
  select property_id,
         regexp_replace(split_part(entry, '|', 1), '^\s+|\s+$', '', 'g') as parameter_name,
         upper(regexp_replace(split_part(entry, '|', 2), '^\s+|\s+$', '', 'g')) as scope
  from entries where entry <> ''
)
select distinct property_id, parameter_name, s as parameter_scope
from parts, unnest(['EVENT', 'USER', 'ITEM']) as t(s)
where parameter_name <> '' and (scope = '' or scope = s)
