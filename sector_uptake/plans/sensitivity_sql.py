"""DuckDB reference queries for the results of the ``sensitivity`` jobs."""

from sector_uptake.plans import terms_sql as terms

HIGH_PRECISION_BREAKDOWN = f"""
    with {terms.ADOPTIONS}
    select agent, code, row_number() over (partition by agent order by repo_count desc, code)::int as rank,
           repo_count, all_count, repo_count / sum(repo_count) over (partition by agent) * 100 as share_pct
    from (select agent, code, count(*) filter (confidence > 0.7) as repo_count, count(*) as all_count
          from adoptions where code is not null group by all)
    where repo_count > 0
"""

RANKING_SENSITIVITY = f"""
    with {terms.ADOPTIONS},
    base as (
        select agent, code, row_number() over (partition by agent order by count(*) desc, code)::int as base_rank
        from adoptions where code is not null group by agent, code
    )
    select agent, threshold_pct, code, count(*) as repo_count,
           count(*) / sum(count(*)) over (partition by agent, threshold_pct) * 100 as share_pct,
           row_number() over (partition by agent, threshold_pct order by count(*) desc, code)::int as rank, base_rank
    from adoptions join base using (agent, code)
    join (select unnest([50, 60, 70, 80, 90]) as threshold_pct) on confidence > threshold_pct / 100
    group by agent, threshold_pct, code, base_rank
"""

MODEL_CHANGE_IMPACT = f"""
    with {terms.ADOPTIONS}, {terms.CLASS_PROBABILITIES},
    moves as (
        select agent, a.code as old_code, l.code as new_code from adoptions a join likeliest l using (nwo)
        where a.code is not null
    )
    select agent, code, count(*) filter (old_code = code) as old_count, count(*) filter (new_code = code) as new_count,
           count(*) filter (old_code = code and new_code = code) as unchanged
    from (select agent, old_code as code from moves union select agent, new_code from moves) join moves using (agent)
    group by agent, code
"""

EXPECTED_SECTOR_COUNTS = f"""
    with {terms.EARLIEST_FIRST_USE}, {terms.CLASS_PROBABILITIES}
    select agent, strftime(first_use_date, '%Y-%m') as month, code, sum(chance) as expected_repos,
           count(*) filter (place = 1) as top_repos
    from earliest join chances using (nwo) group by 1, 2, 3
"""

INTENSITY_WEIGHTED_BREAKDOWN = f"""
    with {terms.MATCHES}, {terms.BEST_PREDICTIONS}
    select agent, predicted_naics as code, count(distinct nwo) as repo_count, count(*) as detections,
           count(distinct nwo) / sum(count(distinct nwo)) over (partition by agent) as repo_share,
           count(*) / sum(count(*)) over (partition by agent) as detection_share
    from detections join best using (nwo) group by agent, predicted_naics
"""
