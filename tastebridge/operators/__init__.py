"""DataFrame transformations.

Operators share these schemas:

* ratings: ``user_id, item_id, rating``; ids may be integers or strings
* edges: ``src, dst, sim``
* predictions: ``user_id, item_id, prediction, actual``

Operators are user-based: they compare users across items. Swapping the two columns with
``ratings.swap_roles`` makes any operator item-based.
"""
