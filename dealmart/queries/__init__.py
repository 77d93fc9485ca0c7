"""Ready-made entry points. Each takes a session and a data folder, and returns a DataFrame.

None of them changes the data folder. Those that run a job do so on a trial store in scratch
space and return what the job wrote; `dealmart.plans` runs the same jobs for real.
"""
