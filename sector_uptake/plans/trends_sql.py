"""DuckDB reference queries for the results of the ``trends`` jobs."""

from sector_uptake.plans import terms_sql as terms

SECTOR_GROWTH = f"""
    with {terms.ADOPTIONS},
    calendar as (
        select agent, strftime(unnest(generate_series(first_day, last_day, interval 1 month)), '%Y-%m') as month
        from (select agent, (min(month) || '-01')::date as first_day, (max(month) || '-01')::date as last_day
              from kept group by agent)
    ),
    grid as (
        select agent, code, month, count(first_use_date) as new_repos,
               lag(new_repos) over (partition by agent, code order by month) as previous
        from calendar
        join (select distinct agent, code from kept) using (agent) left join kept using (agent, code, month)
        group by agent, code, month
    )
    select agent, code, month, new_repos, new_repos - previous as change, change / nullif(previous, 0) as growth,
           change - lag(change) over (partition by agent, code order by month) as acceleration
    from grid
"""

LAUNCH_ALIGNED_ADOPTION = f"""
    with {terms.EARLIEST_FIRST_USE},
    aged as (
        select agent, if(first_use_date::date >= launched_on, date_diff('month', launched_on, first_use_date::date),
            null) as age
        from earliest join agents using (agent)
    ),
    axis as (select agent, unnest(range(max(age) + 1))::int as months_since_launch from aged group by agent)
    select agent, months_since_launch, count(*) filter (age = months_since_launch) as new_repos,
           count(*) filter (age <= months_since_launch) as cumulative_repos,
           count(*) filter (age is null) as before_launch
    from axis join aged using (agent) group by agent, months_since_launch
"""

SECTOR_PENETRATION = f"""
    with {terms.CLASS_PROBABILITIES}, {terms.CURRENT_REPOS},
    members as (
        select code, (select strftime(min(first_use_date), '%Y-%m') from first_use f where f.nwo = r.nwo) as since,
               strftime(unnest(generate_series(date '2025-01-01', date '2026-02-01', interval 1 month)),
                   '%Y-%m') as month
        from likeliest join current_repos r using (nwo) where is_public
    )
    select code, month, count(*) as population, count(*) filter (since <= month) as adopters,
           adopters / population as penetration
    from members group by code, month
"""

TIME_TO_ADOPTION = f"""
    with {terms.CLASS_PROBABILITIES}, {terms.CURRENT_REPOS},
    followed as (
        select code, (select min(first_use_date)
            from first_use f where f.nwo = r.nwo and first_use_date < '2026-03-01') as since,
               created_at
        from likeliest join current_repos r using (nwo)
        where is_public and created_at >= '2025-01-01' and created_at < '2026-03-01'
    ),
    lived as (
        select *, unnest(range(last_age + 1))::int as age_months
        from (select *,
            greatest(date_diff('month', created_at::date, coalesce(since::date, '2026-02-01')), 0) as last_age
              from followed)
    ),
    ages as (
        select code, age_months, count(*) as at_risk, count(since) filter (age_months = last_age) as adopted
        from lived group by code, age_months
    )
    select *, 1 - product(1 - adopted / at_risk) over (partition by code order by age_months) as adopted_share from ages
"""
