-- Five text filters in every order: what each step keeps and removes, per language.
with texts as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), judged as (
    select part, coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic, [f for f in [
        case when len(words) < 100 then 'A' end,
        case when 100 * len(list_distinct(words)) < 80 * len(words) then 'B' end,
        case when 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) then 'C' end,
        case when regexp_matches(text, '[#$%&*|]') then 'D' end,
        case when doc_id > min(doc_id) over (partition by text) then 'E' end] if f is not null] as failed
    from texts left join labels using (doc_id)
), counted as (select part, good, toxic, failed, count(*) as n from judged group by all
), letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as f
), orders as (
    select a.f || b.f || c.f || d.f || e.f as filter_order
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps as (
    select filter_order, step, substr(filter_order, step, 1) as own, string_split(substr(filter_order, 1, step - 1), '') as before
    from orders, (select unnest(range(1, 6))::int as step)
), results as (
    select part, filter_order, step, own,
           sum(n) filter (not list_has_any(failed, before) and not list_contains(failed, own)) as kept,
           sum(n) filter (not list_has_any(failed, before) and list_contains(failed, own)) as removed,
           sum(n) filter (list_has_any(failed, before) and list_contains(failed, own)) as redundant,
           sum(n) filter (failed = [own]) as unique_fails,
           sum(n) filter (good and not list_has_any(failed, before) and list_contains(failed, own)) as good_lost,
           sum(n) filter (toxic and not list_has_any(failed, before) and list_contains(failed, own)) as toxic_lost
    from counted, steps group by all
)
select part, filter_order, step, coalesce(kept, 0)::bigint as kept, coalesce(removed, 0)::bigint as removed,
       coalesce(redundant, 0)::bigint as redundant, coalesce(unique_fails, 0)::bigint as unique_fails,
       coalesce(good_lost, 0)::bigint as good_lost, coalesce(toxic_lost, 0)::bigint as toxic_lost,
       coalesce(sum(removed) over (partition by part, own), 0)::bigint as shapley
from results
