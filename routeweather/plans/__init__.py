"""Jobs: the operators composed over a folder of landed tables.

Every job takes a SparkSession and the folder holding `flight_records`,
`weather_stations` and `weather_responses`, and returns a DataFrame.  The
study period defaults to 2016-07-01 .. 2017-06-30 and can be changed per
call.
"""
