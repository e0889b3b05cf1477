"""Names in SQL and column expressions."""


def quote(name: str) -> str:
    """``name`` as Spark reads one name, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
