from cohortwise.cli import main

main()
