"""DuckDB SQL equivalents of the jobs in ``maintenance``."""

from sector_uptake.plans import terms_sql as terms

MERGE_FIRST_USE = f"""
    with {terms.LEGACY},
    held as (
        select agent, nwo, min(first_use_date) as day, true as known from first_use where nwo is not null group by all
    ),
    incoming as (
        select agent, nwo, min(first_use_date) as day from legacy
        where nwo is not null and first_use_date is not null group by all
    )
    select agent, nwo, least(held.day, incoming.day) as first_use_date,
           case when known is null then 'inserted'
                when incoming.day < held.day or (held.day is null and incoming.day is not null) then 'updated'
                else 'kept' end as action
    from held full join incoming using (agent, nwo)
"""

REPO_SNAPSHOT_UPSERT = f"""
    with {terms.CURRENT_REPOS}
    select nwo, repo_description, repo_topics, language, stars, is_public, collected_at, first_seen
    from current_repos join (select nwo, min(collected_at) as first_seen from repos group by nwo) using (nwo)
"""

INCREMENTAL_FIRST_USE_REFRESH = f"""
    with {terms.MATCHES},
    offers as (
        select agent, nwo, strftime(collected_at, '%Y-%m') as batch, min(ts) as ts from matches
        where sets_first_use and ts is not null group by all
    ),
    compared as (
        select *, (select min(ts)
            from offers o where o.agent = n.agent and o.nwo = n.nwo and o.batch < n.batch) as known
        from offers n
    )
    select agent, batch, count(*) filter (known is null) as inserted, count(*) filter (ts < known) as moved_earlier,
           count(*) filter (ts < known and strftime(ts, '%Y-%m') != strftime(known, '%Y-%m')) as changed_month,
           (select count(distinct nwo) from offers o where o.agent = c.agent and o.batch <= c.batch) as total_repos
    from compared c group by agent, batch
"""

SNAPSHOT_RESTATEMENT = f"""
    with {terms.MATCHES},
    versions as (
        select agent, nwo, strftime(min(ts), '%Y-%m') as later,
               strftime(min(ts) filter (collected_at < timestamptz '2026-01-01 00:00:00+00'), '%Y-%m') as earlier
        from matches where sets_first_use and ts is not null group by agent, nwo
    ),
    months as (select agent, later as month from versions union select agent, earlier from versions)
    select agent, month, count(*) filter (earlier = month) as repos_before,
           count(*) filter (later = month) as repos_now,
           count(*) filter (later = month and earlier is null) as found,
           count(*) filter (later = month and earlier != month) as moved_in,
           count(*) filter (earlier = month and later != month) as moved_out
    from months join versions using (agent) where month is not null group by agent, month
"""

FIRST_USE_RECONCILIATION = f"""
    with {terms.MATCHES}, {terms.EARLIEST_FIRST_USE},
    derived as (
        select agent, nwo, min(ts) as derived_date from matches where sets_first_use and ts is not null group by all
    )
    select agent, nwo, first_use_date as delivered_date, derived_date,
           case when derived_date is null then 'only_delivered' when first_use_date is null then 'only_derived'
                when strftime(first_use_date, '%Y-%m') = strftime(derived_date, '%Y-%m') then 'same_month'
                else 'other_month' end as status
    from earliest full join derived using (agent, nwo)
"""

RESCORE_QUEUE = f"""
    with {terms.CURRENT_REPOS}
    select agent, nwo, if(count(p.predicted_naics) = 0, 'unscored', 'stale') as reason
    from (select distinct agent, nwo from first_use) join current_repos r using (nwo)
    left join (select * from predictions where predicted_naics is not null) p using (agent, nwo)
    group by agent, nwo
    having not bool_or(
        p.predicted_naics is not null and coalesce(p.repo_description, '') = coalesce(r.repo_description, '')
        and list_sort(list_distinct(coalesce(p.repo_topics, []))) = list_sort(list_distinct(coalesce(r.repo_topics,
            [])))
    )
"""

RULE_CHANGE_BACKFILL = f"""
    with {terms.MATCHES}
    select agent, nwo, null::timestamptz as old_date, min(ts) as new_date, 'gained' as change
    from matches where sets_first_use and ts is not null group by agent, nwo
"""
