"""Ready-made queries, each a function of a session and the folder of a `Dataset`.

They never change that folder. One that has to store something works in a new warehouse in the cluster's shared
folder and returns what it reads back from there, so it also serves as a dry run of the job behind it.

Where a result can be stated in plain SQL, a file of the query's name lies beside it; see `plain_sql`.
"""
