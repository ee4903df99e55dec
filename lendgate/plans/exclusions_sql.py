"""DuckDB reference queries for the exclusion and linked-agent jobs."""

from lendgate.plans.shared_sql import LIST_ENTRIES, normalize_key_sql

EXCLUSION_REGISTER = f"""
SELECT urn, max(if(list_name = 'writeoff', 'Yes', 'No')) AS writeoff,
       max(if(list_name = 'otr', 'Yes', 'No')) AS otr, max(if(list_name = 'dls', 'Yes', 'No')) AS dls,
       min(listed_on) AS first_listed_on, max(listed_on) AS last_listed_on,
       (SELECT count(*) FROM agents a WHERE a.urn = e.urn) AS agents
FROM {LIST_ENTRIES} e GROUP BY urn
"""

MISSED_EXCLUSIONS = f"""
SELECT user_key, list_name, a.urn, {normalize_key_sql("a.urn")} AS cleaned_urn, count(*) AS entries
FROM agents a JOIN {LIST_ENTRIES} e ON {normalize_key_sql("a.urn")} = {normalize_key_sql("e.urn")}
GROUP BY ALL HAVING NOT bool_or(a.urn = e.urn)
"""

_LINKS = " UNION ".join(
    f"""SELECT a.user_key AS here, b.user_key AS there FROM agents a JOIN agents b USING ({column})
        WHERE regexp_full_match({column}, '[0-9]+') AND regexp_matches({column}, '[1-9]')"""
    for column in ("user_mob", "urn")
)
_REACH = f"""links AS MATERIALIZED (SELECT * FROM ({_LINKS})), reach AS (
    SELECT user_key, user_key AS other FROM agents
    UNION SELECT user_key, there FROM reach JOIN links ON other = here
)"""

LINKED_AGENT_GROUPS = f"""
WITH RECURSIVE {_REACH}
SELECT r.user_key, min(other) AS group_key, count(*) AS group_size,
       count(DISTINCT branch_code) AS group_branches
FROM reach r JOIN agents a ON a.user_key = other GROUP BY r.user_key
"""

EXCLUSION_LINK_DISTANCE = f"""
WITH RECURSIVE {_REACH}, walks AS (
    SELECT user_key, 0 AS hops, user_key AS nearest_listed,
           (SELECT count(*) FROM reach r WHERE r.user_key = a.user_key) AS group_size
    FROM agents a WHERE urn IN (SELECT urn FROM {LIST_ENTRIES})
    UNION
    SELECT there, hops + 1, nearest_listed, group_size FROM walks JOIN links ON user_key = here
    WHERE hops < group_size
)
SELECT user_key, hops, nearest_listed FROM walks
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY hops, nearest_listed) = 1 AND hops > 0
"""
