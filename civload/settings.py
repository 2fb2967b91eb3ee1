"""Run parameters shared by the loads.

The employee load measures years of service up to a fixed reference time and stamps each
row with a load date, so two runs with the same inputs give the same rows. Plans take these
as keyword arguments; the defaults below are the reference period of the landing data
(responses fetched in December 2026, loaded at the start of 2027).
"""

# Reference time for years of service, and the date written to last_updated.
AS_OF = "2027-01-01 00:00:00"
LOAD_DATE = "2027-01-01"

# Data-source label written on course rows created from the training web service.
SOURCE_LABEL = "API PUSTIKOM"

# Status written on every loaded employee row and on every participant row.
EMPLOYEE_STATUS = "ASN"
PARTICIPANT_STATUS = "LULUS"

# A mean Gregorian year in seconds (365.2425 days), the unit of years of service.
SECONDS_PER_MEAN_YEAR = 31_556_952
