"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It
reads only the columns it needs, so extra columns cannot cause name collisions. Null text is treated
as an empty string, and empty input produces an empty result.
"""

from tapeline.session import pickle_module_by_value

pickle_module_by_value(__name__)
