"""DuckDB SQL reference queries for the jobs in ``comparison``."""

from sector_uptake.plans import terms_sql as terms

_SECTOR_COUNTS = f"""{terms.ADOPTIONS},
    counts as (
        select agent, code, count(*) as repo_count
        from adoptions where code in (select sector from sector_codes) group by all
    )"""

SECTOR_SPECIALIZATION = f"""
    with {_SECTOR_COUNTS}
    select *, repo_count / sum(repo_count) over (partition by agent) as agent_share,
           sum(repo_count) over (partition by code) / sum(repo_count) over () as overall_share,
           agent_share / overall_share as quotient
    from counts
"""

SECTOR_RANK_AGREEMENT = f"""
    with {_SECTOR_COUNTS},
    placed as (
        select agent, code, coalesce(repo_count, 0) as n,
               row_number() over (partition by agent order by n desc, code) as place
        from (select distinct agent, unnest((select list(sector) from sector_codes)) as code from counts)
        left join counts using (agent, code)
    ),
    ranked as (select *, avg(place) over (partition by agent, n) as mean_rank from placed)
    select a.agent as agent_a, b.agent as agent_b,
           nullif(corr(a.mean_rank, b.mean_rank), 'nan'::double) as rank_correlation,
           bool_or(a.place = 1 and b.place = 1) as same_leader
    from ranked a join ranked b on a.code = b.code and a.agent < b.agent group by 1, 2
"""

AGENT_OVERLAP = """
    with held as (select agent, list(distinct nwo) as names from first_use where nwo is not null group by agent)
    select a.agent as agent_a, b.agent as agent_b, len(a.names) as repos_a, len(b.names) as repos_b,
           len(list_intersect(a.names, b.names)) as shared, shared / (repos_a + repos_b - shared) as jaccard
    from held a join held b on a.agent < b.agent
"""

AGENT_SUCCESSION = f"""
    with {terms.EARLIEST_FIRST_USE},
    steps as (
        select lag(agent) over repo as from_agent, agent as to_agent,
               (epoch_us(first_use_date) - lag(epoch_us(first_use_date)) over repo) / 86400000000 as gap
        from earliest window repo as (partition by nwo order by first_use_date, agent)
    )
    select from_agent, to_agent, count(*) as repo_count, median(gap) as median_gap_days
    from steps where from_agent is not null group by all
"""

OWNER_ADOPTION = f"""
    with {terms.EARLIEST_FIRST_USE}, {terms.BEST_PREDICTIONS},
    owned as (select split_part(nwo, '/', 1) as owner, * from earliest left join best using (nwo)),
    main as (
        select owner, predicted_naics as main_code from owned where predicted_naics is not null group by 1, 2
        qualify row_number() over (partition by owner order by count(distinct nwo) desc, predicted_naics) = 1
    )
    select owner, count(distinct nwo) as repo_count, count(distinct agent) as agent_count,
           min(first_use_date) as first_use_date, count(distinct predicted_naics) as sector_count, main_code
    from owned left join main using (owner) group by owner, main_code
"""

ADOPTER_PROFILE = f"""
    with {terms.EARLIEST_FIRST_USE}, {terms.CURRENT_REPOS},
    described as (
        select agent, language, stars, (epoch_us(first_use_date) - epoch_us(created_at)) / 86400000000 as age
        from earliest left join current_repos using (nwo)
    ),
    placed as (
        select agent, 'language' as dimension, language as value from described
        union all select agent, 'stars', case when stars < 1 then 'under_1' when stars < 10 then 'under_10'
                                              when stars < 100 then 'under_100' when stars >= 100 then '100_up' end
        from described
        union all select agent, 'age', case when age < 1 then 'under_1' when age < 30 then 'under_30'
                                            when age < 365 then 'under_365' when age >= 365 then '365_up' end
        from described
    )
    select agent, dimension, coalesce(value, '(unknown)') as bucket, count(*) as repo_count,
           count(*) / sum(count(*)) over (partition by agent, dimension) as share
    from placed group by 1, 2, 3
"""

AUTHOR_SELF_SELECTION = f"""
    with {terms.MATCHES},
    activity as (
        select author, unnest(['events', 'repos', 'active_days']) as measure,
               unnest([count(distinct (kind, event_id)), count(distinct nwo), count(distinct ts::date)]) as value
        from event_rows where author != '' and not ends_with(author, '[bot]') and ts < '2025-01-01' group by author
    ),
    credits as (select distinct author, agent, true as credits from matches where {terms.IN_PERIOD})
    select agent, measure, count(value) filter (credits) as attributing,
           count(value) filter (credits is null) as others,
           avg(value) filter (credits) as attributing_mean, avg(value) filter (credits is null) as others_mean,
           (attributing_mean - others_mean) / nullif(stddev_samp(value), 0) as std_difference
    from (select agent, unnest(['events', 'repos', 'active_days']) as measure from agents)
    left join activity using (measure) left join credits using (author, agent) group by agent, measure
"""
