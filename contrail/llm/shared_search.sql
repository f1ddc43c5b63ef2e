-- The twenty best documents for each benchmark item, by weighted common terms.
with doc_terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
    from documents
), item_terms as (
    select item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
    from benchmark
), sizes as (select doc_id, count(*) as n from doc_terms group by all
), corpus as (select count(*) as docs, sum(n)::bigint as terms from sizes
), occurrences as (
    select doc_id, term, count(*) as tf from doc_terms where term in (select term from item_terms) group by all
), weights as (
    select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint as w
    from occurrences, corpus group by term, docs
), gains as (
    select doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (100 - 25 + ((25 * n * docs) // terms)))) as gain
    from occurrences join sizes using (doc_id) join weights using (term), corpus
), scores as (select item_id, doc_id, sum(gain)::bigint as score from item_terms join gains using (term) group by all
), ranked as (
    select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
    from scores where score > 0
)
select * from ranked where rank <= 20
