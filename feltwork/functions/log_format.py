"""Regular expressions and markers for the hand-history text format.

Patterns that start with ``.+`` are anchored. This does not affect matches, and keeps failed matching linear in the
line length.
"""

HAND_SEPARATOR = "\n\n\n"
# The separator before line endings are normalized, and the prefix of every well-formed hand.
RAW_HAND_SEPARATOR = r"(?:\r\n?+|\n){3}"
HAND_HEADER_PREFIX = "PokerStars Hand #"

# Header fields: the first three are on a hand's first line, the other two on its second.
HAND_ID = r"PokerStars Hand #(\d+):"
STAKES = r"\(\$(\d+\.\d+)/\$(\d+\.\d+)\)"
DATE_TIME = r" - (.+)$"
TABLE_NAME = r"Table '([^']+)'"
BUTTON_SEAT = r"Seat #(\d+)"
HEADER_LINES = 2

# Body lines that are parsed into the action log.
ROSTER_PREFIX = "Seat "
ROSTER = r"Seat (\d+): (.+) \(\$(\d+(?:\.\d+)?) in chips\)"
ACTION = r"^(.+): (.+)"
AMOUNT = r"\$(\d+\.\d+)"
COLLECTION = r"^(.+) collected \$(\d+(?:\.\d+)?) (.+)"

# Line prefixes that mark the start of a stage.
STAGE_MARKERS = {
    "*** HOLE CARDS ***": "preflop",
    "*** FLOP ***": "flop",
    "*** TURN ***": "turn",
    "*** RIVER ***": "river",
    "*** SHOWDOWN ***": "showdown",
    "*** SUMMARY ***": "summary",
}

# Patterns used only for full accounting and statistics. Unlike AMOUNT, these also match whole-dollar amounts.
WAGER = r"^(?:posts small blind|posts big blind|calls|bets) \$(\d+(?:\.\d+)?)"
BET = r"^bets \$(\d+(?:\.\d+)?)"
RAISE_TO = r"^raises \$\d+(?:\.\d+)? to \$(\d+(?:\.\d+)?)"
RETURNED_BET = r"^Uncalled bet \(\$(\d+(?:\.\d+)?)\) returned to (.+)"
POT_SUMMARY = r"^Total pot \$(\d+(?:\.\d+)?) \| Rake \$(\d+(?:\.\d+)?)"
DEALT_PREFIX = "Dealt to "
BRACKETS = r"\[([^\]]*)\]"
BOARD = r"^Board \[([2-9TJQKA][cdhs](?: [2-9TJQKA][cdhs]){4})\]"
SHOWN_CARDS = r"^shows \[([2-9TJQKA][cdhs] [2-9TJQKA][cdhs])\]"
