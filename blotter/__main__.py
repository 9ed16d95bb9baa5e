import sys

from blotter.plans import assessment, runner

if sys.argv[1:2] == ["assessment"]:
    assessment.main(sys.argv[2:])
else:
    runner.main()
