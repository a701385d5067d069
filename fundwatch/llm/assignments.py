"""Extract ``name = value`` assignments from anywhere in source code and configuration files.

A single lenient lexer handles the syntax common to most languages: ``=``, ``:``, ``:=``, ``=>`` and
``+=``, quoted or annotated names, ``#define`` and ``ENV``, XML elements, calls that take a setting
name and value, separate ``name`` and ``value`` fields, and passwords in URLs. A value is a YAML
block, or a sequence of string literals, bare words, references and calls, joined by ``+``, by a
fallback operator such as ``or``, or by implicit concatenation. Values may start on the next line,
and multiple assignment (``a, b = 1, 2``) is supported.
"""

import re
from dataclasses import dataclass, field, replace

# Prefilter that matches every text containing an assignment and is much faster than parsing.
ASSIGNMENT_HINT = r"""[:=]|#define|ENV|</|\(["']"""

_TARGET = re.compile(
    r"""
      (?: \#define | (?m:^ENV) ) [ \t]++ (?P<defined>\w++) [ \t]++
    | (?<=\() (?: (?<=(?:get|set|put|env)\() | (?<=(?:define|option|config)\() | (?<=Property\() )
      ["'] (?P<setting>[\w.-]++) ["'] , \s*+
    | <(?P<element>[A-Za-z_][\w.-]*+)> (?P<content>[^<>\n]++) </(?P=element)>
    | (?m:^) [ \t]*+ \(?+ (?P<names>[A-Za-z_][\w.]*+ (?: , [ \t]*+ [A-Za-z_][\w.]*+ )++) \)?+
      [ \t]*+ :?=(?!=) [ \t]*+ \(?+
    | (?<![\w.-]) -*+ (?P<name>[A-Za-z_][\w.-]*+) ["']?+ \]?+ [ \t]*+
      (?: : [ \t]*+ [A-Za-z_&][\w.\[\]]*+ [ \t]++ (?==) )?
      (?: (?P<append>\+=) | := | => | =(?!=) | :(?![/:]) ) [ \t]*+
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
      [bfru]{0,2}+ (?<!\\) (?P<quote>(?P<triple>"{3}|'{3})|["'`])
      (?P<string>(?: \\. | (?!(?P=quote)) (?(triple)(?s:.)|.) )*+) (?P=quote)
    | \$\{ (?P<variable>[\w.]++) \}
    | (?P<bare>[^\s"'`,;&(){}\[\]<>]++) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_VALUE_START = re.compile(r"[^\s,;&(){}\[\]<>]")
_OPERATOR = r"(?:\+|\|\||\?\?|or\b)\s*+"
_OPERAND_SEPARATOR = re.compile(rf"""[ \t]*+(?:{_OPERATOR}|(?=["']|\$\{{))""")
_BRACKET = re.compile(r"""\(\s*+(?=[bfru]{0,2}+["']|[\w.]++\s*+[)+(])""")
_BRACKETED_OPERAND_SEPARATOR = re.compile(
    rf"""\s*+(?:{_OPERATOR}|(?=[bfru]{{0,2}}+["']))"""
)
_REST_OF_CALL = re.compile(rf"[^()\[\]\n]*+[)\]](?:\.\w++\(\))*+[ \t]*+{_OPERATOR}")
_NEXT_LINE = re.compile(r"""\\?\r?\n(?:[ \t]++|(?=["']))""")
_COMMA = re.compile(r"[ \t]*+,[ \t]*+")
_BLOCK = re.compile(
    r"[|>][+-]?+[ \t\r]*+\n(?P<lines>(?P<indent> ++).*+(?:\n(?P=indent).*+)*+)"
)
_BLOCK_LINE = re.compile(r"\S[^\r\n]*+")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")


@dataclass
class Assignment:
    """A parsed assignment of a value to a name.

    ``literals`` holds text spans, and ``sources`` holds the indices of earlier assignments that
    this value references. A ``nested`` assignment starts before the ``end`` of another and is only
    parsed up to its first call, so no part of the text is scanned more than twice.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    quoted: bool = False
    nested: bool = False
    end: int = 0


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order, followed by any passwords embedded in URLs.

    A reference resolves to the most recent preceding assignment to that name.
    """
    parsed: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    position = max_end = 0
    while target := _TARGET.search(text, position):
        name = next(
            filter(None, target.group("defined", "setting", "element", "names", "name"))
        )
        max_end = max(max_end, parsed[-1].end if parsed else 0)
        nested = target.start() < max_end
        if target["names"]:
            candidates = [
                Assignment(raw_name.strip(), nested=nested)
                for raw_name in name.split(",")
            ]
            assignments, position = _parse_values(
                candidates, text, target.end(), symbol_table
            )
            symbol_table |= {
                item.name: index for index, item in enumerate(assignments, len(parsed))
            }
            parsed += assignments
            continue
        if name.lower() == "value" and parsed:
            name = _resolve_setting_name(parsed[-1], text) or name
        assignment = Assignment(name, nested=nested)
        position = target.end()
        if target["append"] and name in symbol_table:
            assignment.sources.append(symbol_table[name])
        if target["element"]:
            _add_string(assignment, text, *target.span("content"), symbol_table)
        elif block := _BLOCK.match(text, position):
            position = block.end()
            for line in _BLOCK_LINE.finditer(text, *block.span("lines")):
                _add_string(assignment, text, *line.span(), symbol_table)
        elif (line_break := _NEXT_LINE.match(text, position)) and not _is_target(
            text, line_break.end()
        ):
            position = _parse_value(assignment, text, line_break.end(), symbol_table)
        elif not _is_label_only(text, position):
            position = _parse_value(assignment, text, position, symbol_table)
        symbol_table[name] = len(parsed)
        parsed.append(assignment)
    for url in _URL_PASSWORD.finditer(text):
        parsed.append(Assignment("url_password"))
        _add_string(parsed[-1], text, *url.span(1), symbol_table)
    return parsed


def _resolve_setting_name(previous: Assignment, text: str) -> str | None:
    """Return the setting name for a ``value`` field, as in ``key="timeout" value="30"``."""
    if previous.name.lower() in ("name", "key") and len(previous.literals) == 1:
        return text[slice(*previous.literals[0])]
    return None


def _is_label_only(text: str, position: int) -> bool:
    """Check whether another assignment follows immediately, as in ``Note: password = ...``."""
    next_target = _TARGET.match(text, position)
    return bool(next_target and _VALUE_START.match(text, next_target.end()))


def _is_target(text: str, position: int) -> bool:
    """Check whether an assignment target, optionally quoted, starts at ``position``."""
    return bool(_TARGET.match(text, position + text.startswith(("'", '"'), position)))


def _parse_values(
    assignments: list[Assignment],
    text: str,
    position: int,
    symbol_table: dict[str, int],
) -> tuple[list[Assignment], int]:
    """Parse one value per name. With too few values, treat the last name as a keyword argument."""
    first_end = end = _parse_value(assignments[0], text, position, symbol_table)
    for assignment in assignments[1:]:
        comma = _COMMA.match(text, end)
        if not comma or _TARGET.match(text, comma.end()):
            return [replace(assignments[0], name=assignments[-1].name)], first_end
        end = _parse_value(assignment, text, comma.end(), symbol_table)
    return assignments, end


def _parse_value(
    assignment: Assignment, text: str, position: int, symbol_table: dict[str, int]
) -> int:
    """Add the operands at ``position`` to the assignment and return the offset to resume from.

    Scanning resumes after the operands, or at the first call's arguments, which may hold settings.
    """
    separator_pattern = _OPERAND_SEPARATOR
    args_start = None
    if bracket := _BRACKET.match(text, position):
        separator_pattern = _BRACKETED_OPERAND_SEPARATOR
        position = bracket.end()
    while operand := _OPERAND.match(text, position):
        position = operand.end()
        reference = operand["variable"] or (operand["bare"] or "").removeprefix("$")
        if operand["call"]:
            args_start = args_start or position
            if (receiver := reference.rpartition(".")[0]) in symbol_table:
                assignment.sources.append(symbol_table[receiver])
            if assignment.nested or not (
                rest_of_call := _REST_OF_CALL.match(text, position)
            ):
                break
            position = rest_of_call.end()
            continue
        if operand["quote"]:
            _add_string(assignment, text, *operand.span("string"), symbol_table)
        elif reference in symbol_table:
            assignment.sources.append(symbol_table[reference])
        elif operand["bare"]:
            assignment.literals.append(operand.span("bare"))
        if separator := separator_pattern.match(text, position):
            position = separator.end()
        elif not operand["variable"]:
            break
    assignment.end = position
    return args_start or position


def _add_string(
    assignment: Assignment,
    text: str,
    start: int,
    end: int,
    symbol_table: dict[str, int],
) -> None:
    """Add a string to the assignment, split into known interpolated variables and literal spans."""
    assignment.quoted = True
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if (name := placeholder[1] or placeholder[2]) in symbol_table:
            assignment.sources.append(symbol_table[name])
            if start < placeholder.start():
                assignment.literals.append((start, placeholder.start()))
            start = placeholder.end()
    if start < end:
        assignment.literals.append((start, end))
