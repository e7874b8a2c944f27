"""Process identity: argv tokens, process names, labels and shell-quoted command lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telelake.functions.fields import is_array, is_string, strip

# Placeholders tracers write for unreadable argv slots; dropped in any case.
ARGV_PLACEHOLDERS = ["(null)", "<null>", "(fault)", "<fault>"]

# Characters that never need quoting for a POSIX shell.
SHELL_SAFE = r"^[A-Za-z0-9_@%+=:,./-]+$"


# Parts of a shell word: plain text, an escaped character, and text in single or double quotes. Possessive, so that
# long texts need neither backtracking nor a deep stack.
_PARTS = r"""[^ \t\r\n'"\\]++|\\.|'[^']*+'|"(?:[^"\\]++|\\.)*+\""""
_WORD = rf"(?s)((?:{_PARTS})++)"


def shell_words(text: Column) -> Column:
    """POSIX shell words; unbalanced quotes keep the whole text as one word."""
    def unquoted(part: Column) -> Column:
        inner = F.substring(part, F.lit(2), F.char_length(part) - 2)
        return (F.when(part.startswith("'"), inner).when(part.startswith('"'), F.regexp_replace(inner, r'\\(["\\])', "$1"))
                .when(part.startswith("\\"), F.substring(part, F.lit(2), F.lit(1))).otherwise(part))

    words = F.transform(F.regexp_extract_all(text, F.lit(_WORD)), lambda word: F.array_join(
        F.transform(F.regexp_extract_all(word, F.lit(f"(?s)({_PARTS})")), unquoted), ""))
    return F.when(text.rlike(rf"(?s)\A(?:[ \t\r\n]++|{_PARTS})*+\z"), words).otherwise(F.array(text))


def _clean_tokens(tokens: Column) -> Column:
    trimmed = F.transform(tokens, lambda t: strip(t))
    return F.filter(trimmed, lambda t: t.isNotNull() & (t != F.lit(""))
                    & ~F.lower(t).isin(*ARGV_PLACEHOLDERS))


def argv_tokens(x: Column) -> Column:
    """argv from a VARIANT: an array keeps its string elements; a string splits into
    shell words. Tokens are stripped; blanks and tracer placeholders are dropped.

    Strings without quotes or backslashes are simply split on white space.
    """
    as_array = F.try_variant_get(x, "$", "array<variant>")
    from_array = F.transform(as_array, lambda e: F.when(is_string(e), F.try_variant_get(e, "$", "string")))
    text = F.when(is_string(x), F.try_variant_get(x, "$", "string"))
    quoted = text.rlike(r"['\"\\]")
    simple = F.split(F.trim(text, F.lit(" \t\r\n")), r"[ \t\r\n]+")
    shell = shell_words(text)
    from_text = F.when(strip(text) == F.lit(""), F.array().cast("array<string>")).when(quoted, shell).otherwise(simple)
    tokens = F.when(is_array(x), from_array).when(is_string(x), from_text)
    return F.coalesce(_clean_tokens(tokens), F.array().cast("array<string>"))


def basename(path: Column) -> Column:
    """Last path segment after trailing slashes are removed; ``/`` gives ''."""
    return F.substring_index(F.regexp_replace(path, "/+$", ""), "/", -1)


def first_present(*cols: Column) -> Column:
    """First non-NULL, non-blank text."""
    return F.coalesce(*[F.when(strip(c) != F.lit(""), c) for c in cols])


def process_name(comm: Column, binary: Column, argv: Column) -> Column:
    """Base name of the first of comm, binary and argv[0]."""
    return basename(first_present(comm, binary, F.get(argv, 0)))


def process_label(name: Column, binary: Column, argv: Column) -> Column:
    """Lowercased base name of the first of name, binary and argv[0]; '' when none."""
    return F.coalesce(F.lower(basename(first_present(name, binary, F.get(argv, 0)))), F.lit(""))


def shell_quote(token: Column) -> Column:
    """Quote one token for a POSIX shell only when needed, with single quotes."""
    escaped = F.concat(F.lit("'"), F.replace(token, F.lit("'"), F.lit("'\"'\"'")), F.lit("'"))
    return (F.when(token == F.lit(""), F.lit("''"))
            .when(token.rlike(SHELL_SAFE), token).otherwise(escaped))


def command_line(argv: Column) -> Column:
    """argv joined by single spaces with shell quoting; NULL when argv is empty."""
    return F.when(F.size(argv) > 0, F.array_join(F.transform(argv, shell_quote), " "))
