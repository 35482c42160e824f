"""Pure-Python reference implementation of licence text normalization."""

import re

from feltwork.llm.licenses import EQUIVALENT_SPELLINGS, HOLDER_NAME_DELIMITERS

COPYRIGHT_PATTERN = re.compile(
    r"[^a-z0-9]*?(copyright:? *(\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})"
)


def normalize_text(text: str) -> str:
    body_lines, follows_copyright = [], False
    for line in text.lower().split("\n"):
        if COPYRIGHT_PATTERN.match(line):
            follows_copyright = True
        elif any(map(str.isalnum, line)) or "&" in line:
            prefix_match = re.match(
                r"[^a-z0-9]*?(\d[.)] "
                + "|all rights reserved" * follows_copyright
                + ")",
                line,
            )
            body_lines.append(line[prefix_match.end() :] if prefix_match else line)
            follows_copyright = False
    normalized = " ".join(body_lines)
    for before, after in HOLDER_NAME_DELIMITERS * ("liable" in normalized):
        holder_pattern = f"({before})(?= ).{{1,100}}?\\W({after})".replace(
            "(?= )", r"\W"
        ).replace(" ", r"\W+")
        normalized = re.sub(holder_pattern, r"\1 \2", normalized)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    return "".join(filter(str.isalnum, normalized))
