"""Default prompt templates for the coaching jobs. Every job also accepts a custom template."""

QUICK_ADVICE = (
    "This is the poker table as {hero} sees it. Name anything important that the picture does not show, "
    "and then recommend one move."
)

DESCRIBE_ONLY = "Describe this poker table for {hero}: the street, the board, the pot, and every seat with its stack."

DESCRIBE_TABLE = (
    f"{DESCRIBE_ONLY} End with the other players, written exactly as\n"
    'player_info = {"player": [...], "stage": [...], "seat": [...]}\n'
    "where a stage is preflop, flop, turn or river, and a seat is BTN, SB, BB, UTG, MP or HJ."
)

RESTATE = "{situation}"

_OPPONENT_STATS = (
    "From that position they have played {n_plays} hands, raised {n_raises} times and won {n_wins}.\n"
    "The table: {situation}\n"
    "Recommend one move and say why."
)
STATS_ADVICE = (
    "You advise {hero}. On the {stage}, {player} in {seat} chose to {play}.\n"
    + _OPPONENT_STATS
)
OPPONENT_ADVICE = (
    "You advise {hero}, who is up against {player} in {seat} on the {stage}.\n"
    + _OPPONENT_STATS
)
REVIEW = (
    STATS_ADVICE
    + " End with exactly one of the words folds, checks, calls, bets and raises."
)
