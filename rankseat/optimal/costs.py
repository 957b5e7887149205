"""Cost weights that encode three lexicographic objectives for a chain of moves in one integer.

Leaving someone unseated outweighs any loss of rank, and one rank outweighs any number of moves.
The per-move cost prevents excess flow from cycling between equally good seats.
"""

MOVE_COST = 1
RANK_COST = 2**30
UNSEATED_COST = 2**60

# Chains that end in a free seat cost less than this threshold; all others cost more.
BLOCKED_DISTANCE = UNSEATED_COST // 2

# Columns holding the number of persons seated at each rank, per preference list.
SEATS = ["seats_1", "seats_2", "seats_3"]
