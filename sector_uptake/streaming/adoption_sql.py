"""DuckDB SQL for the expected output of the ``adoption`` streams once all input has been processed."""

from sector_uptake.plans import terms_sql as terms

STREAM_SECTOR_COUNTS = f"with {terms.ADOPTIONS} select agent, month, code, count(*) as new_repos from kept group by all"

STREAM_ADOPTION_MATCH = (
    f"with {terms.ADOPTIONS} select agent, nwo, first_use_date, code from adoptions"
)
