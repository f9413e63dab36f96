"""DuckDB reference query for the output of the ``publishing`` stream once all input is processed."""

from sector_uptake.plans import terms_sql as terms

STREAM_DELIVERY_PUBLISHING = f"""
    with {terms.LEGACY},
    dated as (
        select agent, nwo, strftime(min(first_use_date), '%Y-%m') as month
        from (select * from first_use union all by name select * from legacy)
        where first_use_date is not null group by all
    ),
    coded as (
        select agent, nwo, predicted_naics as code from predictions where predicted_naics is not null
        qualify 1 = row_number() over (
            partition by agent, nwo order by if(isnan(confidence), null, confidence) desc nulls last, predicted_naics
        )
    ),
    kept as (select agent, month, code from dated join coded using (agent, nwo) join agents using (agent)),
    {terms.SERIES}
    select agent, month, code, new_repos, cumulative_repos,
           sum(new_repos) over (partition by agent)::bigint as total_repos
    from series
"""
