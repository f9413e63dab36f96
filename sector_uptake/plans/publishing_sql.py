"""DuckDB reference queries for the results of the ``publishing`` jobs."""

from sector_uptake.plans import terms_sql as terms

ADOPTION_CHART_JOB = f"""
    with {terms.ADOPTIONS}, {terms.SERIES}
    select agent, (month || '-01')::date as month_start, least(rank, 11) as rank,
           if(series.rank > 10, 'Other', code || ': ' || coalesce(chart_label, code)) as label,
           sum(new_repos)::bigint as new_repos
    from series join agents using (agent) left join sector_codes using (code) group by 1, 2, 3, 4
"""

WEB_SERIES_EXPORT = f"""
    with {terms.ADOPTIONS}, {terms.SERIES}
    select agent, code, rank, code || ': ' || coalesce(short_label, code) as name, coalesce(color, '#666666') as color,
           months, monthly, cumulative, sum(cumulative[-1]) over (partition by agent)::bigint as total_repos
    from (select agent, code, rank, list(month order by month) as months, list(new_repos order by month) as monthly,
                 list(cumulative_repos order by month) as cumulative
          from series group by agent, code, rank)
    join agents using (agent) left join sector_codes using (code)
"""

DASHBOARD_HEADLINE = f"""
    with {terms.ADOPTIONS}, {terms.SERIES},
    totals as (
        select agent, count(*) as total_repos, count(distinct month) as month_count,
               count(distinct code) as sector_count,
               if(count(*) >= 1000000, 1000000, 1000) as unit
        from kept group by agent
    )
    select agent, total_repos,
           if(total_repos < 1000, total_repos::varchar,
              printf('%.1f', (total_repos + (total_repos % unit * 4 = unit)::int) / unit) || if(unit = 1000, 'K', 'M')
           ) as total_text,
           month_count, sector_count, code as top_code
    from totals join ranks using (agent) where rank = 1
"""

SERIES_AS_OF = f"""
    with {terms.ADOPTIONS}, {terms.SERIES}
    select agent, code, month, (dense_rank() over (partition by agent order by month) - 1)::int as month_index,
           cumulative_repos
    from series where month <= '2025-09'
"""
