"""Play codes of the league's play-by-play feed, as the rules use them."""

# Made shots: two-pointer, three-pointer, dunk.
MADE_FIELD_GOALS = (93, 94, 100)
# Missed shots: two-pointer, three-pointer, dunk.
MISSED_FIELD_GOALS = (97, 98, 533)
FREE_THROW_MADE = 92
FREE_THROW_MISSED = 96
FREE_THROWS = (92, 96)
OFFENSIVE_REBOUND = 101
DEFENSIVE_REBOUND = 104
TURNOVER = 106
OFFENSIVE_FOUL = 109
# Assists on a two-pointer and on a three-pointer (the assist on a free throw, 119, is not used).
ASSISTS_ON_FIELD_GOALS = (107, 108)
# Fouls that give free throws.
FOULS_WITH_FREE_THROWS = (160, 161, 162, 163)
STARTER = 599
SUB_IN = 112
SUB_OUT = 115
PERIOD_END = 116
PERIOD_START = 121
JUMP_BALL_WON = 178

# Every shot or free throw event of the play-by-play.
SHOT_EVENTS = (92, 93, 94, 96, 97, 98, 100, 533)
# Events whose team has the ball: shots, free throws, rebounds, turnovers, offensive fouls.
BALL_EVENTS = (92, 93, 94, 96, 97, 98, 100, 533, 101, 104, 106, 109)
# Made shots in the shot chart (free throw, two, three, dunk).
MADE_SHOT_CODES = (92, 93, 94, 100)
THREE_POINT_CODES = (94, 98)
DUNK_CODES = (100, 533)

# Display names of the competitions.
COMPETITION_NAMES = {1: "Liga Endesa", 2: "Copa del Rey", 3: "Supercopa"}
