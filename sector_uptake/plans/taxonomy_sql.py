"""DuckDB reference queries for the results of the ``taxonomy`` jobs."""

from sector_uptake.plans import terms_sql as terms

_STRIPPED = terms.strip("predicted_naics")
_NORMALIZED = f"if(contains({_STRIPPED}, '-'), {_STRIPPED}, left({_STRIPPED}, 2))"

TAXONOMY_USAGE = """
    select code, description, not contains(code, '-') as is_primary, code = sector as is_sector,
           count(predicted_naics) as prediction_rows, count(distinct nwo) as repo_count
    from sector_codes left join predictions on code = predicted_naics group by all
"""

NORMALIZE_CODES = f"select agent, nwo, predicted_naics, {_NORMALIZED} as normalized_code from predictions"

VALIDATE_CODES = f"""
    select agent, nwo, predicted_naics, code is not null as is_valid, description
    from predictions left join sector_codes on code = {_STRIPPED}
"""

DESCRIBE_CODES = """
    select agent, nwo, predicted_naics, description as naics_description
    from predictions left join sector_codes on code = predicted_naics
"""

UNMAPPED_CODES = """
    select agent, predicted_naics as code, count(*) as row_count,
           sum(count(*)) over (partition by agent)::bigint as agent_unmapped
    from predictions anti join sector_codes on sector_codes.code = predicted_naics group by agent, predicted_naics
"""

CONSOLIDATED_SECTOR_BREAKDOWN = f"""
    with chosen as (
        select agent, nwo, sector from predictions join sector_codes on code = {_NORMALIZED}
        qualify row_number() over (
            partition by agent, nwo order by if(isnan(confidence), null, confidence) desc nulls last, sector) = 1
    )
    select agent, sector, count(*) as repo_count, count(*) / sum(count(*)) over (partition by agent) * 100 as share_pct
    from chosen semi join first_use using (agent, nwo) group by agent, sector
"""

PREDICTION_CONFLICTS = """
    select nwo, list_sort(list(distinct predicted_naics)) as codes, list_sort(list(distinct agent)) as agents,
           bool_or(codes_of_agent > 1) as within_agent
    from (select *, count(distinct predicted_naics) over (partition by nwo, agent) as codes_of_agent
          from predictions where nwo is not null and predicted_naics is not null)
    group by nwo having count(distinct predicted_naics) > 1
"""

TOP_TOPICS_BY_SECTOR = f"""
    with entries as (
        select predicted_naics as code, nwo, {terms.ascii_lower("trim(unnest(repo_topics), ' ')")} as topic
        from predictions where nwo is not null and predicted_naics in (select sector from sector_codes)
    )
    select code, row_number() over (partition by code order by count(distinct nwo) desc, topic)::int as rank,
           topic, count(distinct nwo) as repo_count
    from entries where topic != '' group by code, topic qualify rank <= 10
"""
