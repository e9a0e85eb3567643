"""Column names shared across the library.

Tables use one of three layouts:

* *wide*: ``id_code``, an optional ``target`` and one double column per feature;
* *packed*: the same rows with all features assembled into one ``features`` vector, used as model input;
* *cells*: long format, with one row per input row and feature, holding the ``feature`` index and its ``value``.
"""

ID = "id_code"
LABEL = "target"
VECTOR = "features"
FEATURE = "feature"
VALUE = "value"
SPLIT = "split"
ROLE = "role"
MODEL_NO = "model_no"

FEATURES = tuple(f"var_{index}" for index in range(200))
