"""A plain, sequential reading of export files, used to check the Spark reader.

It walks each file character by character with the usual CSV state machine:
at a field start, a quote opens a quoted field; inside one, a doubled quote
is a literal quote and a single quote closes it; after the closing quote only
a comma or the end of the line may follow. Text after a closing quote, or a
quote inside an unquoted field, makes the record malformed; reading then
goes on as unquoted text up to the next comma or line end.
"""

from __future__ import annotations

import re

HEADER = (
    "id,company,location,dates,job-title,summary,pros,cons,advice-to-mgmt,overall-ratings,"
    "work-balance-stars,culture-values-stars,carrer-opportunities-stars,comp-benefit-stars,"
    "senior-mangemnet-stars,helpful-count,link"
)
N_FIELDS = 17
_INT = re.compile(r"^[+-]?[0-9]+$")


def header_ok(first_line: str | None) -> bool:
    if first_line is None:
        return False
    if first_line.startswith("\ufeff"):
        first_line = first_line[1:]
    return first_line == HEADER


def parse_file(lines: list[tuple[int, str]]) -> list[tuple[int, str | None, list | None]]:
    """Records of one file as ``(first line_no, reason, fields)``; [] if the header is wrong."""
    lines = sorted(lines)
    if not lines or lines[0][0] != 1 or not header_ok(lines[0][1]):
        return []
    out = []
    i = 1
    while i < len(lines):
        start, text = lines[i]
        if text == "":
            i += 1
            continue
        fields: list = []
        cur: list[str] = []
        quoted = False
        bad = False
        state = "F"
        unclosed = False
        while True:
            for ch in text:
                if state == "F":
                    if ch == '"':
                        state, quoted = "Q", True
                    elif ch == ",":
                        fields.append(None)
                    else:
                        state = "U"
                        cur.append(ch)
                elif state == "U":
                    if ch == ",":
                        fields.append("".join(cur) if (cur or quoted) else None)
                        cur, quoted, state = [], False, "F"
                    else:
                        if ch == '"':
                            bad = True
                        cur.append(ch)
                elif state == "Q":
                    if ch == '"':
                        state = "C"
                    else:
                        cur.append(ch)
                else:  # just after a closing quote
                    if ch == '"':
                        cur.append('"')
                        state = "Q"
                    elif ch == ",":
                        fields.append("".join(cur))
                        cur, quoted, state = [], False, "F"
                    else:
                        bad = True
                        cur.append(ch)
                        state = "U"
            if state == "Q":
                i += 1
                if i >= len(lines):
                    unclosed = True
                    break
                cur.append("\n")
                text = lines[i][1]
                continue
            if state == "F":
                fields.append(None)
            else:
                fields.append("".join(cur) if (cur or quoted) else None)
            break
        i += 1
        if unclosed or bad:
            out.append((start, "malformed", None))
            continue
        first = fields[0]
        if first is None or not _INT.match(first) or not (-(2**63) <= int(first) < 2**63):
            out.append((start, "bad_id", None))
            continue
        reason = None
        if len(fields) < N_FIELDS:
            reason = "too_few_fields"
        elif len(fields) > N_FIELDS:
            reason = "too_many_fields"
        padded = (fields + [None] * N_FIELDS)[:N_FIELDS]
        padded[0] = int(first)
        out.append((start, reason, padded))
    return out


def parse_all(rows) -> dict[str, list]:
    """``rows`` of (file, exported_at, line_no, value) to parsed records per file."""
    files: dict[str, list] = {}
    for f, _, n, v in rows:
        files.setdefault(f, []).append((n, v))
    return {f: parse_file(ls) for f, ls in files.items()}
