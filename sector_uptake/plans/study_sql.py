"""DuckDB reference query for the result of the ``study`` job."""

from sector_uptake.plans import terms_sql as terms

FULL_STUDY_RUN = f"""
    with {terms.STUDY_FIRST_USE}, {terms.CLASS_PROBABILITIES},
    kept as (
        select agent, strftime(first_use_date, '%Y-%m') as month, code from study_first_use join likeliest using (nwo)
    ),
    {terms.SERIES}
    select * exclude (rank) from series
"""
