"""Jobs over the star: the model, KPI reports, analyses, quality checks,
warehouse refreshes, incremental merges, approximate answers, market baskets
and learned models. Each ``*_sql`` module holds DuckDB SQL that states what
its sibling's jobs return, used by the tests."""
