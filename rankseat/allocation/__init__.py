"""Group allocation: assign first choices, then run six greedy phases of moves and chains."""
