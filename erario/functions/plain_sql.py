"""DuckDB SQL equivalents of the column functions, used by the other ``plain_sql`` modules."""


def exact(amount: str) -> str:
    """Cast an amount to an exact decimal."""
    return f"CAST({amount} AS DECIMAL(24, 2))"


def amount(text: str) -> str:
    """Parse a Brazilian-formatted money string as a double."""
    return f"TRY_CAST(replace(replace({text}, '.', ''), ',', '.') AS DOUBLE)"


def normalize_money_text(text: str) -> str:
    """Convert a money string to decimal-point notation, or null if it is not a plain number."""
    number = f"replace(replace(trim({text}, ' '), '.', ''), ',', '.')"
    return rf"CASE WHEN regexp_full_match({number}, '[+-]?(\d+\.?\d*|\.\d+)') THEN {number} END"


def parse_day_first_date(text: str) -> str:
    """Parse a dd/MM/yyyy string as a date."""
    matches_format = (
        rf"regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') AND {text} NOT LIKE '%0000'"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%d/%m/%Y')::DATE END"


def clean_name(name: str) -> str:
    """Uppercase a name and trim leading and trailing spaces."""
    return f"upper(trim({name}, ' '))"


def normalize_name(name: str) -> str:
    """Clean a name and collapse whitespace to single spaces."""
    return clean_name(rf"regexp_replace({name}, '[ \t\r\n\f]+', ' ', 'g')")


def fold_name(name: str) -> str:
    """Normalize a name and strip its accents."""
    return f"translate({normalize_name(name)}, 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC')"
