"""Optimal seating under hard capacity constraints, solved as a minimum-cost flow between groups.

Persons with the same preference list are interchangeable, so the solvers work on distinct lists
with person counts. Everyone starts in their best usable choice, and two steps alternate until no
group is over capacity:

1. Compute each group's *distance*: the minimum cost of moving one member out, along a path that
   ends in a free seat or, at a far higher cost, leaves someone unseated.
2. Push the excess of every over-capacity group along the moves on these shortest paths.

This is the successive shortest path algorithm, which keeps the seating optimal throughout.

Both solvers use the same tie-breaking rules, so who is seated does not depend on course size. Among
equal-cost moves, a person takes the best-ranked. Persons leave a group in this order: those who
become unseated first, then by ascending destination, then by ascending preference list.
"""
