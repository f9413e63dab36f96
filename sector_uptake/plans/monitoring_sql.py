"""DuckDB SQL equivalents of the jobs in ``monitoring``."""

from sector_uptake.plans import terms_sql as terms

SIGNATURE_DRIFT = f"""
    with {terms.MATCHES},
    totals as (
        select kind, strftime(ts, '%Y-%m') as month, count(*) as n from event_rows where {terms.IN_PERIOD} group by all
    ),
    hits as (
        select rule_id, strftime(ts, '%Y-%m') as month, count(*) as k from matches where {terms.IN_PERIOD} group by all
    ),
    compared as (
        select rule_id, agent, month, n as event_rows, coalesce(k, 0) as matched_rows,
               sum(coalesce(k, 0)) over baseline / sum(n) over baseline * n as expected_rows
        from detection_rules join totals using (kind) left join hits using (rule_id, month)
        window baseline as (partition by rule_id order by month rows between 3 preceding and 1 preceding)
    )
    select *, case when expected_rows is null then 'no_baseline'
                   when matched_rows < least(expected_rows / 2, expected_rows - 3 * sqrt(expected_rows)) then 'dropped'
                   when expected_rows < least(matched_rows / 2, matched_rows - 3 * sqrt(matched_rows)) then 'surged'
                   else 'steady' end as status
    from compared
"""

ADOPTION_NOWCAST = f"""
    with {terms.MATCHES},
    firsts as (
        select agent, strftime(ts, '%Y-%m') as month, max(collected_at) over (partition by agent) as crawl_end,
               strftime(collected_at, '%d %X.%f') > strftime(crawl_end, '%d %X.%f')
                   and crawl_end::date < last_day(crawl_end::date) as in_next_step,
               greatest(date_diff('month', ts::date, collected_at::date) + in_next_step::int, 0) as delay,
               greatest(date_diff('month', ts::date, crawl_end::date), 0) as age
        from matches where sets_first_use and {terms.IN_PERIOD}
        qualify row_number() over (partition by agent, nwo order by ts, collected_at) = 1
    ),
    steps as (
        select agent, step, count(*) filter (delay < step) / count(*) as kept_share
        from (select *, unnest(range(delay, age + 1)) as step from firsts) group by agent, step
    ),
    months as (select agent, month, age, count(*) as known_repos from firsts group by all)
    select m.agent, month, known_repos, coalesce(product(kept_share), 1) as completeness,
           known_repos / nullif(completeness, 0) as expected_repos, age = 0 as is_open
    from months m left join steps s on s.agent = m.agent and step > age group by m.agent, month, age, known_repos
"""
