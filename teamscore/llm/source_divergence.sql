-- Distances between the sources of each language and the terms that set a source apart.
with docs as (
    select row_number() over () as id, coalesce(text, '') as text, coalesce(lang, '') as lang, coalesce(source, '') as source
    from documents
), occurrences as (
    select id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as term
    from docs
), kept as (
    select lang, term, count(*) as everywhere from occurrences group by all having count(distinct id) >= 3
), groups as (
    select distinct lang, source from docs
), sizes as (
    select lang, count(*) as v, sum(everywhere) as n from kept group by all
), grid as (
    select lang, source, term, everywhere, count(id) as n
    from groups join kept using (lang) left join occurrences using (lang, source, term) group by all
), shares as (
    select g.*, s.v, 1 + (1000000000::hugeint * (g.n + 1)) // (sum(g.n) over (partition by lang, source) + s.v) as p,
           1 + (1000000000::hugeint * (g.everywhere + 1)) // (s.n + s.v) as q
    from grid g join sizes s using (lang)
), found as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)::bigint as value
    from groups a join groups b on a.lang = b.lang and a.source != b.source
    left join shares x on x.lang = a.lang and x.source = a.source
    left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term
    group by all
    union all
    select lang, source, 'term', term, ((p - q) * (p - q) // q)::bigint from shares where n > 0 and p > q
)
select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from found qualify part = 'pair' or rank <= 200
