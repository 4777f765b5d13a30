"""Jobs over a dataset folder.

Every public function here takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns the result as a DataFrame.  Tables that several
jobs share (the splits, the fitted effects) are written once per application
to the session's checkpoint folder and read back from there.
"""
