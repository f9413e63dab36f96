"""Brute-force DuckDB SQL reference queries for the expected output of some of the jobs in ``jobs``."""

_FINITE = "len([x for x in embedding if isfinite(x)]) = len(embedding)"

NEAREST_EMBEDDINGS = f"""
    with vectors as (select vec_id, [floor(256 * x::double) for x in embedding] as v from embeddings where {_FINITE}),
    scored as (
        select q.vec_id as query_id, c.vec_id, list_inner_product(q.v, c.v)::bigint as score
        from vectors q join vectors c on q.vec_id != c.vec_id where q.vec_id % 50 = 0
    )
    select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
    from scored qualify rank <= 5
"""

TOP_COLLOCATIONS = r"""
    with pieces as (
        select coalesce(lang, 'und') as lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) as piece
        from documents
    ),
    split as (select lang, regexp_extract_all(piece, '[^\x20\x09]+') as w from pieces),
    places as (select lang, unnest(w) as x, unnest(w[2:]) as y, unnest(w[3:]) as z from split),
    ones as (select lang, x, count(*) as f from places group by all),
    twos as (select lang, x, y, count(*) as f from places where y is not null group by all having f >= 10),
    threes as (select lang, x, y, z, count(*) as f from places where z is not null group by all having f >= 10),
    containing as (select lang, x, y, f from threes union all select lang, y, z, f from threes),
    cuts as (
        select p.lang, concat_ws(' ', p.x, p.y) as phrase, p.f as a, 1 as k, l.f as l, r.f as r
        from twos p join ones l using (lang, x) join ones r on (r.lang, r.x) = (p.lang, p.y)
        anti join containing c on c.lang = p.lang and c.x = p.x and c.y = p.y and 100 * c.f >= 50 * p.f
        union all
        select p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, 1, l.f, r.f
        from threes p join ones l using (lang, x) join twos r on (r.lang, r.x, r.y) = (p.lang, p.y, p.z)
        union all
        select p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, 2, l.f, r.f
        from threes p join twos l using (lang, x, y) join ones r on (r.lang, r.x) = (p.lang, p.z)
    ),
    weakest as (
        select *, (1000000::hugeint * a * a // (l::hugeint * r))::bigint as score from cuts
        qualify row_number() over (partition by lang, phrase order by score, k) = 1
    )
    select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
           phrase, a, l, r, n, score
    from weakest join (select lang, sum(f)::bigint as n from ones group by lang) using (lang)
    qualify rank <= 2000
"""
