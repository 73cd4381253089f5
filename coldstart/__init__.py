"""Cold-start recommendation on Spark.

Finds the users who should be offered a new item that nobody has rated yet: known items are clustered twice,
by content features and by latent rating factors; the two clusterings are linked through their shared
members; users are scored against the factor clusters; each new item goes to the audiences of the content
clusters it resembles. Every step is a DataFrame transformation built from Spark's own expressions.
"""

from coldstart.params import DEFAULT, Params

__all__ = ["DEFAULT", "Params"]
